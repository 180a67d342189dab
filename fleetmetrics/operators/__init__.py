"""DataFrame-to-DataFrame building blocks shared by the batch plans and the streams."""
