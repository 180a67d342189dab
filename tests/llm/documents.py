"""Odd documents that every text job has to bear, made up for the tests."""

LONG = " ".join(f"word{i % 977}, Élan{i % 13}" for i in range(20000))

ODD = [
    (7, None, "a"), (3, "", None), (5, " \n\t ", "a"), (9, "one", "b"), (9, "one", "b"), (2, LONG, "b"),
    (None, "no id, but two  spaces", "c"), (1, "İstanbul ﬁ ▁ 日本語 don't <|endoftext|> </s> \u0000 é", None),
    (4, "Same text. Twice.", "a"), (6, "Same text. Twice.", "c"),
]


def odd_documents(spark):
    """The rows with columns whose names the jobs also use for their own results."""
    rows = [(i, t, s, None, 1, "x") for i, t, s in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, score int, size string")
