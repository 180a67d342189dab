-- Distinct digest rows whose text matches 'select%' or 'update%' (ASCII case folded, backslash literal).
SELECT DISTINCT * FROM query_digests
WHERE translate(digest_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE 'select%' OR translate(digest_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE 'update%'
