-- The three municipalities per district with most house sales, and their share of the district total.
WITH sold AS (
  SELECT district_name_fr AS district, municipality_name_fr, sum(n_transactions) AS muni_sales
  FROM int_transaction
  WHERE property_type = 'house_all' AND district_name_fr IS NOT NULL
  GROUP BY district_name_fr, municipality_name_fr
),
ranked AS (
  SELECT *,
         sum(muni_sales) OVER (PARTITION BY district) AS district_total_sales,
         row_number() OVER (PARTITION BY district ORDER BY muni_sales DESC NULLS FIRST, municipality_name_fr NULLS LAST) AS place
  FROM sold
)
SELECT district,
       municipality_name_fr,
       muni_sales,
       district_total_sales,
       double(round(try_cast(printf('%.14e', try_divide(100D * muni_sales, district_total_sales)) AS decimal(38, 12)), 2)) AS sales_pct,
       bigint(place) AS rank
FROM ranked
WHERE place <= 3
