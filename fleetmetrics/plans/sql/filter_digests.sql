-- Distinct digest rows included by 'select%' or 'update%' and not excluded by '%for update'.
SELECT DISTINCT * FROM query_digests
WHERE (translate(digest_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE 'select%' OR translate(digest_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE 'update%') AND NOT (translate(digest_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%for update')
