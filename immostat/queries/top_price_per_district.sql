-- The three municipalities per district with the highest mean quarterly median house price.
WITH priced AS (
  SELECT district_name_fr AS district, municipality_name_fr, avg(median_price) AS price
  FROM int_transaction
  WHERE property_type = 'house_all' AND n_transactions >= 50
  GROUP BY district_name_fr, municipality_name_fr
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY district ORDER BY price DESC NULLS FIRST, municipality_name_fr NULLS LAST) AS place
  FROM priced
)
SELECT district,
       municipality_name_fr,
       double(round(try_cast(printf('%.14e', price) AS decimal(38, 12)))) AS avg_median_price,
       bigint(place) AS rank
FROM ranked
WHERE place <= 3
