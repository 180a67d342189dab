-- Distinct digest rows with text that does not match '%for update' (ASCII case folded); NULL text is dropped.
SELECT DISTINCT * FROM query_digests
WHERE digest_text IS NOT NULL AND NOT (translate(digest_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%for update')
