-- Sampling id: first MD5 byte of the decimal id in bits 32..39 over the low 32 bits.
SELECT seq_uid,
       ((('0x' || substr(md5(seq_uid::VARCHAR), 1, 2))::INTEGER)::BIGINT * 4294967296
         + (seq_uid % 4294967296)) AS sampling_uid,
       (('0x' || substr(md5(seq_uid::VARCHAR), 1, 2))::INTEGER % 16)::INTEGER AS shard
FROM user_ids
