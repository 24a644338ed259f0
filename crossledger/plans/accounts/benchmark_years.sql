-- The years for which accounts are published.
SELECT unnest([2004, 2007, 2011, 2014, 2017, 2019, 2023]) AS year
