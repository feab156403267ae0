-- Per district, the municipality whose mean house price is furthest from the district mean, either way.
WITH towns AS (
  SELECT district_name_fr AS district, municipality_name_fr, sum(median_price) AS total, count(median_price) AS n
  FROM int_transaction
  WHERE property_type = 'house_all' AND n_transactions >= 50 AND district_name_fr IS NOT NULL
  GROUP BY district_name_fr, municipality_name_fr
),
means AS (
  SELECT district,
         municipality_name_fr,
         try_divide(total, n) AS town,
         try_divide(sum(total) OVER (PARTITION BY district), sum(n) OVER (PARTITION BY district)) AS around
  FROM towns
),
gaps AS (
  SELECT *, abs(town - around) AS gap, max(abs(town - around)) OVER (PARTITION BY district) AS widest
  FROM means
)
SELECT district,
       municipality_name_fr,
       double(round(try_cast(printf('%.14e', town) AS decimal(38, 12)))) AS muni_median,
       double(round(try_cast(printf('%.14e', around) AS decimal(38, 12)))) AS district_median,
       double(round(try_cast(printf('%.14e', gap) AS decimal(38, 12)))) AS diff_abs
FROM gaps
WHERE gap = widest
