-- Every distinct record of mtm_messages with its Avro key and value decoded, in DuckDB SQL.
-- Bytes come from hex(); varints are read with list lambdas (an int wider than 32 bits or a
-- long wider than 64 is an error); array blocks are walked by a recursive CTE; doubles are
-- rebuilt from their IEEE-754 bits.  error is null_key, bad_key, null_value, bad_value or null.
WITH RECURSIVE
recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM mtm_messages),
b0 AS (SELECT *, CASE WHEN key IS NOT NULL THEN list_transform(range(octet_length(key)), lambda i: ('0x' || substr(hex(key), 2 * i + 1, 2))::INTEGER) END AS kb,
                 CASE WHEN value IS NOT NULL THEN list_transform(range(octet_length(value)), lambda i: ('0x' || substr(hex(value), 2 * i + 1, 2))::INTEGER) END AS vb FROM recs),
k1 AS (SELECT *, list_position(list_transform(kb[(0) + 1:(0) + 10], lambda x: x < 128), true)::BIGINT AS n1 FROM b0),
k2 AS (SELECT *, CASE WHEN n1 IS NOT NULL THEN list_sum(list_transform(range(n1), lambda j: ((kb[(0) + 1 + j] & 127)::HUGEINT) << (7 * j))) END AS u1 FROM k1),
k3 AS (SELECT *, CASE WHEN u1 < 18446744073709551616 THEN xor((u1) >> 1, -((u1) & 1)) END AS slen FROM k2),
k4 AS (SELECT *, CASE WHEN slen >= 0 AND n1 + slen <= len(kb) THEN (n1 + slen)::BIGINT END AS p2 FROM k3),
k5 AS (SELECT *, list_position(list_transform(kb[(p2) + 1:(p2) + 10], lambda x: x < 128), true)::BIGINT AS n2 FROM k4),
k6 AS (SELECT *, CASE WHEN n2 IS NOT NULL THEN list_sum(list_transform(range(n2), lambda j: ((kb[(p2) + 1 + j] & 127)::HUGEINT) << (7 * j))) END AS u2, (p2 + n2)::BIGINT AS p3 FROM k5),
k7 AS (SELECT *, list_position(list_transform(kb[(p3) + 1:(p3) + 5], lambda x: x < 128), true)::BIGINT AS n3 FROM k6),
k8 AS (SELECT *, CASE WHEN n3 IS NOT NULL THEN list_sum(list_transform(range(n3), lambda j: ((kb[(p3) + 1 + j] & 127)::HUGEINT) << (7 * j))) END AS u3 FROM k7),
keys AS (SELECT *, coalesce(len(kb) > 0 AND p2 IS NOT NULL AND u2 < 18446744073709551616 AND u3 < 4294967296, false) AS key_ok FROM k8),
v1 AS (SELECT *, list_position(list_transform(vb[(0) + 1:(0) + 5], lambda x: x < 128), true)::BIGINT AS m1 FROM keys),
v2 AS (SELECT *, CASE WHEN m1 IS NOT NULL THEN list_sum(list_transform(range(m1), lambda j: ((vb[(0) + 1 + j] & 127)::HUGEINT) << (7 * j))) END AS du FROM v1),
vals AS (SELECT *, coalesce(len(vb) > 0 AND du < 4294967296, false) AS date_ok FROM v2),
blk(topic, "partition", "offset", vb, step, pos, start, cnt, state) AS (
  SELECT topic, "partition", "offset", vb, 0, m1, NULL::BIGINT, NULL::BIGINT, 'open' FROM vals WHERE date_ok
  UNION ALL
  SELECT topic, "partition", "offset", vb, step + 1,
         CASE WHEN nstate = 'open' THEN (istart + 8 * ccount)::BIGINT END,
         istart, ccount, nstate
  FROM (
    SELECT *,
      CASE WHEN c IS NULL THEN 'bad'
           WHEN c = 0 THEN 'done'
           WHEN c < 0 AND (ns IS NULL OR pos + nc + ns > len(vb)) THEN 'bad'
           WHEN abs(c) > (len(vb) - (pos + nc + coalesce(ns, 0))) / 8 THEN 'bad'
           ELSE 'open' END AS nstate,
      (pos + nc + CASE WHEN c < 0 THEN coalesce(ns, 0) ELSE 0 END)::BIGINT AS istart,
      CASE WHEN c IS NOT NULL AND c <> 0 THEN abs(c)::BIGINT END AS ccount
    FROM (
      SELECT *, CASE WHEN c0 < 0 THEN list_position(list_transform(vb[(pos + nc) + 1:(pos + nc) + 10], lambda x: x < 128), true) END::BIGINT AS ns
      FROM (
        SELECT *, CASE WHEN cu < 18446744073709551616 AND pos + nc <= len(vb) THEN xor((cu) >> 1, -((cu) & 1)) END AS c0
        FROM (
          SELECT *, CASE WHEN nc IS NOT NULL THEN list_sum(list_transform(range(nc), lambda j: ((vb[(pos) + 1 + j] & 127)::HUGEINT) << (7 * j))) END AS cu
          FROM (SELECT *, list_position(list_transform(vb[(pos) + 1:(pos) + 10], lambda x: x < 128), true)::BIGINT AS nc FROM blk WHERE state = 'open') a) b) c) d
    , LATERAL (SELECT CASE WHEN c0 = -9223372036854775808 THEN NULL ELSE c0 END AS c) e
  ) f
),
blk_end AS (SELECT topic, "partition", "offset", bool_or(state = 'done') AS fin, bool_or(state = 'bad') AS failed
            FROM blk GROUP BY ALL),
items AS (
  SELECT topic, "partition", "offset", step, j,
         list_sum(list_transform(range(8), lambda k: (vb[start + 8 * j + 1 + k]::HUGEINT) << (8 * k))) AS bits
  FROM blk, range(cnt) AS r(j) WHERE state = 'open' AND cnt > 0 AND start IS NOT NULL
),
dbl AS (
  SELECT topic, "partition", "offset", step, j,
    CASE WHEN ((bits >> 52) & 2047) = 2047 THEN
           CASE WHEN (bits & 4503599627370495) = 0 THEN (CASE WHEN bits >> 63 = 1 THEN '-inf' ELSE 'inf' END)::DOUBLE
                ELSE 'nan'::DOUBLE END
         WHEN ((bits >> 52) & 2047) = 0 THEN
           (CASE WHEN bits >> 63 = 1 THEN -1.0 ELSE 1.0 END)::DOUBLE * ((bits & 4503599627370495)::DOUBLE * pow(2.0, -1074))
         ELSE (CASE WHEN bits >> 63 = 1 THEN -1.0 ELSE 1.0 END)::DOUBLE
              * ((4503599627370496 + (bits & 4503599627370495))::DOUBLE * pow(2.0, ((bits >> 52) & 2047)::INTEGER - 1075))
    END AS x
  FROM items
),
lists AS (SELECT topic, "partition", "offset", list(x ORDER BY step, j) AS xs FROM dbl GROUP BY ALL),
decoded AS (
  SELECT v.topic, v."partition", v."offset", v."timestamp", v.segment, v.key, v.value,
    CASE WHEN v.key IS NULL THEN 'null_key' WHEN NOT v.key_ok THEN 'bad_key'
         WHEN v.value IS NULL THEN 'null_value'
         WHEN NOT v.date_ok OR NOT coalesce(e.fin, false) OR coalesce(e.failed, true) THEN 'bad_value' END AS error
    , v.kb, v.n1, v.slen, v.u2, v.u3, v.du, l.xs
  FROM vals v LEFT JOIN blk_end e USING (topic, "partition", "offset")
              LEFT JOIN lists l USING (topic, "partition", "offset")
)
SELECT topic, "partition", "offset", "timestamp", segment, key, value, error,
  CASE WHEN error IS NULL THEN decode(from_hex(substr(hex(key), 2 * n1 + 1, (2 * slen)::BIGINT))) END AS job_id,
  CASE WHEN error IS NULL THEN xor((u2) >> 1, -((u2) & 1))::BIGINT END AS scenario,
  CASE WHEN error IS NULL THEN xor((u3) >> 1, -((u3) & 1))::INTEGER END AS hop_limit,
  CASE WHEN error IS NULL THEN xor((du) >> 1, -((du) & 1))::INTEGER END AS date,
  CASE WHEN error IS NULL THEN coalesce(xs, []::DOUBLE[]) END AS mtms
FROM decoded
