-- Penguin measurements centred and divided by the population deviation (1 when zero).
WITH t AS (
  SELECT obs_id,
         CASE WHEN regexp_matches(trim(bill_length_mm, ' ' || chr(9)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(bill_length_mm, ' ' || chr(9)) AS DOUBLE) END AS a,
         CASE WHEN regexp_matches(trim(bill_depth_mm, ' ' || chr(9)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(bill_depth_mm, ' ' || chr(9)) AS DOUBLE) END AS b,
         CASE WHEN regexp_matches(trim(flipper_length_mm, ' ' || chr(9)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(flipper_length_mm, ' ' || chr(9)) AS DOUBLE) END AS c,
         CASE WHEN regexp_matches(trim(body_mass_g, ' ' || chr(9)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(body_mass_g, ' ' || chr(9)) AS DOUBLE) END AS d
  FROM penguin_obs
), s AS (
  SELECT avg(a) ma, coalesce(nullif(stddev_pop(a), 0), 1) sa, avg(b) mb, coalesce(nullif(stddev_pop(b), 0), 1) sb,
         avg(c) mc, coalesce(nullif(stddev_pop(c), 0), 1) sc, avg(d) md, coalesce(nullif(stddev_pop(d), 0), 1) sd FROM t
)
SELECT obs_id, (a - ma) / sa AS bill_length_mm, (b - mb) / sb AS bill_depth_mm, (c - mc) / sc AS flipper_length_mm,
       (d - md) / sd AS body_mass_g
FROM t, s
