-- Java's Double.toString text of a DOUBLE named x, in DuckDB SQL: DuckDB's own text gives the
-- shortest round-trip digits, which are laid out the Java way (plain from 1e-3 up to 1e7,
-- else d.dddE<n>; NaN, Infinity, -0.0).
(CASE WHEN isnan(x) THEN 'NaN' WHEN isinf(x) THEN (CASE WHEN signbit(x) THEN '-' ELSE '' END) || 'Infinity' WHEN x = 0 THEN (CASE WHEN signbit(x) THEN '-' ELSE '' END) || '0.0' ELSE (CASE WHEN signbit(x) THEN '-' ELSE '' END) || (CASE WHEN (CASE WHEN contains(abs(x)::VARCHAR, 'e') THEN split_part(abs(x)::VARCHAR, 'e', 2)::INTEGER ELSE (CASE WHEN split_part(abs(x)::VARCHAR, '.', 1) <> '0' THEN length(split_part(abs(x)::VARCHAR, '.', 1)) - 1 ELSE -(length(split_part(abs(x)::VARCHAR, '.', 2)) - length(ltrim(split_part(abs(x)::VARCHAR, '.', 2), '0'))) - 1 END) END) BETWEEN 0 AND 6 THEN (CASE WHEN length((CASE WHEN contains(abs(x)::VARCHAR, 'e') THEN rtrim(replace(split_part(abs(x)::VARCHAR, 'e', 1), '.', ''), '0') ELSE rtrim(ltrim((split_part(abs(x)::VARCHAR, '.', 1) || split_part(abs(x)::VARCHAR, '.', 2)), '0'), '0') END)) > (CASE WHEN contains(abs(x)::VARCHAR, 'e') THEN split_part(abs(x)::VARCHAR, 'e', 2)::INTEGER ELSE (CASE WHEN split_part(abs(x)::VARCHAR, '.', 1) <> '0' THEN length(split_part(abs(x)::VARCHAR, '.', 1)) - 1 ELSE -(length(split_part(abs(x)::VARCHAR, '.', 2)) - length(ltrim(split_part(abs(x)::VARCHAR, '.', 2), '0'))) - 1 END) END) + 1 THEN left((CASE WHEN contains(abs(x)::VARCHAR, 'e') THEN rtrim(replace(split_part(abs(x)::VARCHAR, 'e', 1), '.', ''), '0') ELSE rtrim(ltrim((split_part(abs(x)::VARCHAR, '.', 1) || split_part(abs(x)::VARCHAR, '.', 2)), '0'), '0') END), (CASE WHEN contains(abs(x)::VARCHAR, 'e') THEN split_part(abs(x)::VARCHAR, 'e', 2)::INTEGER ELSE (CASE WHEN split_part(abs(x)::VARCHAR, '.', 1) <> '0' THEN length(split_part(abs(x)::VARCHAR, '.', 1)) - 1 ELSE -(length(split_part(abs(x)::VARCHAR, '.', 2)) - length(ltrim(split_part(abs(x)::VARCHAR, '.', 2), '0'))) - 1 END) END) + 1) || '.' || substr((CASE WHEN contains(abs(x)::VARCHAR, 'e') THEN rtrim(replace(split_part(abs(x)::VARCHAR, 'e', 1), '.', ''), '0') ELSE rtrim(ltrim((split_part(abs(x)::VARCHAR, '.', 1) || split_part(abs(x)::VARCHAR, '.', 2)), '0'), '0') END), (CASE WHEN contains(abs(x)::VARCHAR, 'e') THEN split_part(abs(x)::VARCHAR, 'e', 2)::INTEGER ELSE (CASE WHEN split_part(abs(x)::VARCHAR, '.', 1) <> '0' THEN length(split_part(abs(x)::VARCHAR, '.', 1)) - 1 ELSE -(length(split_part(abs(x)::VARCHAR, '.', 2)) - length(ltrim(split_part(abs(x)::VARCHAR, '.', 2), '0'))) - 1 END) END) + 2) ELSE (CASE WHEN contains(abs(x)::VARCHAR, 'e') THEN rtrim(replace(split_part(abs(x)::VARCHAR, 'e', 1), '.', ''), '0') ELSE rtrim(ltrim((split_part(abs(x)::VARCHAR, '.', 1) || split_part(abs(x)::VARCHAR, '.', 2)), '0'), '0') END) || repeat('0', (CASE WHEN contains(abs(x)::VARCHAR, 'e') THEN split_part(abs(x)::VARCHAR, 'e', 2)::INTEGER ELSE (CASE WHEN split_part(abs(x)::VARCHAR, '.', 1) <> '0' THEN length(split_part(abs(x)::VARCHAR, '.', 1)) - 1 ELSE -(length(split_part(abs(x)::VARCHAR, '.', 2)) - length(ltrim(split_part(abs(x)::VARCHAR, '.', 2), '0'))) - 1 END) END) + 1 - length((CASE WHEN contains(abs(x)::VARCHAR, 'e') THEN rtrim(replace(split_part(abs(x)::VARCHAR, 'e', 1), '.', ''), '0') ELSE rtrim(ltrim((split_part(abs(x)::VARCHAR, '.', 1) || split_part(abs(x)::VARCHAR, '.', 2)), '0'), '0') END))) || '.0' END) WHEN (CASE WHEN contains(abs(x)::VARCHAR, 'e') THEN split_part(abs(x)::VARCHAR, 'e', 2)::INTEGER ELSE (CASE WHEN split_part(abs(x)::VARCHAR, '.', 1) <> '0' THEN length(split_part(abs(x)::VARCHAR, '.', 1)) - 1 ELSE -(length(split_part(abs(x)::VARCHAR, '.', 2)) - length(ltrim(split_part(abs(x)::VARCHAR, '.', 2), '0'))) - 1 END) END) BETWEEN -3 AND -1 THEN ('0.' || repeat('0', -(CASE WHEN contains(abs(x)::VARCHAR, 'e') THEN split_part(abs(x)::VARCHAR, 'e', 2)::INTEGER ELSE (CASE WHEN split_part(abs(x)::VARCHAR, '.', 1) <> '0' THEN length(split_part(abs(x)::VARCHAR, '.', 1)) - 1 ELSE -(length(split_part(abs(x)::VARCHAR, '.', 2)) - length(ltrim(split_part(abs(x)::VARCHAR, '.', 2), '0'))) - 1 END) END) - 1) || (CASE WHEN contains(abs(x)::VARCHAR, 'e') THEN rtrim(replace(split_part(abs(x)::VARCHAR, 'e', 1), '.', ''), '0') ELSE rtrim(ltrim((split_part(abs(x)::VARCHAR, '.', 1) || split_part(abs(x)::VARCHAR, '.', 2)), '0'), '0') END)) ELSE (left((CASE WHEN contains(abs(x)::VARCHAR, 'e') THEN rtrim(replace(split_part(abs(x)::VARCHAR, 'e', 1), '.', ''), '0') ELSE rtrim(ltrim((split_part(abs(x)::VARCHAR, '.', 1) || split_part(abs(x)::VARCHAR, '.', 2)), '0'), '0') END), 1) || '.' || CASE WHEN length((CASE WHEN contains(abs(x)::VARCHAR, 'e') THEN rtrim(replace(split_part(abs(x)::VARCHAR, 'e', 1), '.', ''), '0') ELSE rtrim(ltrim((split_part(abs(x)::VARCHAR, '.', 1) || split_part(abs(x)::VARCHAR, '.', 2)), '0'), '0') END)) > 1 THEN substr((CASE WHEN contains(abs(x)::VARCHAR, 'e') THEN rtrim(replace(split_part(abs(x)::VARCHAR, 'e', 1), '.', ''), '0') ELSE rtrim(ltrim((split_part(abs(x)::VARCHAR, '.', 1) || split_part(abs(x)::VARCHAR, '.', 2)), '0'), '0') END), 2) ELSE '0' END || 'E' || (CASE WHEN contains(abs(x)::VARCHAR, 'e') THEN split_part(abs(x)::VARCHAR, 'e', 2)::INTEGER ELSE (CASE WHEN split_part(abs(x)::VARCHAR, '.', 1) <> '0' THEN length(split_part(abs(x)::VARCHAR, '.', 1)) - 1 ELSE -(length(split_part(abs(x)::VARCHAR, '.', 2)) - length(ltrim(split_part(abs(x)::VARCHAR, '.', 2), '0'))) - 1 END) END)::VARCHAR) END) END)
