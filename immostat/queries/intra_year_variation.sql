-- How much house prices vary within a year, per municipality, averaged over years, in percent.
WITH yearly AS (
  SELECT municipality_name_fr, district_name_fr, year, try_divide(stddev_samp(median_price), avg(median_price)) AS variation
  FROM int_transaction
  WHERE property_type = 'house_all' AND n_transactions >= 50
  GROUP BY municipality_name_fr, district_name_fr, year
  HAVING count(*) >= 2
)
SELECT municipality_name_fr,
       district_name_fr,
       double(round(try_cast(printf('%.14e', 100D * avg(variation)) AS decimal(38, 12)), 2)) AS avg_cv_pct
FROM yearly
WHERE variation IS NOT NULL
GROUP BY municipality_name_fr, district_name_fr
