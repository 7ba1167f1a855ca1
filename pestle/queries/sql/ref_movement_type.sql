SELECT k AS ref_key, id AS raw_type, coalesce(code, 'N/A') AS canonical_type,
       coalesce(number, -1)::BIGINT AS canonical_key, coalesce(sign, 0)::SMALLINT AS qty_sign
FROM member_lists
LEFT JOIN (VALUES ('IN', 'Прихід', 1, 1), ('OUT', 'Видача', 2, -1), ('TRANSFER', 'Переміщення', 3, 0),
                  ('WRITEOFF', 'Списання', 4, -1)) AS types(code, word, number, sign) ON id IN (code, word)
WHERE dimension = 'ref_movement_type'
UNION ALL SELECT -1, 'N/A', 'N/A', -1, 0::SMALLINT
