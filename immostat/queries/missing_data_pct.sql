-- Share of municipality-quarter rows with no or too few sales, per property type and district.
WITH counted AS (
  SELECT property_type,
         district_name_fr AS district,
         count(*) AS total_periods,
         count_if(n_transactions IS NULL) AS no_data,
         count_if(n_transactions < 50) AS insufficient_data
  FROM int_transaction
  GROUP BY property_type, district_name_fr
)
SELECT *,
       no_data + insufficient_data AS missing_count,
       -- Shares are rounded half up from 15 significant digits, as printed.
       double(round(try_cast(printf('%.14e', 100D * (no_data + insufficient_data) / total_periods) AS decimal(38, 12)), 2)) AS missing_percentage
FROM counted
