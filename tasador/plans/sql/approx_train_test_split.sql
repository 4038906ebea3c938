-- Shuffle-free split: test when the seeded hash of the id falls in the lowest fifth.
WITH {{stages}}
SELECT id, operation_type,
       CASE WHEN ('0x' || substr(md5('42:' || id), 1, 15))::UBIGINT / 1152921504606846976.0 < 0.2
            THEN 'test' ELSE 'train' END AS split
FROM training WHERE operation_type IN ('Venta', 'Alquiler')
