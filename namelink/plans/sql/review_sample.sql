SELECT name_a, name_b, score, band, count(*) OVER (PARTITION BY band) AS band_size
FROM (SELECT *, CAST(floor(score / 5) * 5 AS INTEGER) AS band FROM {{similar_name_pairs}})
QUALIFY row_number() OVER (PARTITION BY band ORDER BY sha256(name_a || '|' || name_b), name_a, name_b) <= 50
