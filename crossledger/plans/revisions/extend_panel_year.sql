-- The wide panel after all revisions, with a column for 2025.
-- uses: merge_revisions
SELECT * FROM (
    SELECT indicator, economy, 'yr' || year AS header, value FROM merge_revisions
    UNION ALL SELECT indicator, economy, NULL, NULL FROM indicator_panel
) PIVOT (max(value) FOR header IN (
    'yr1990', 'yr1995', 'yr2000', 'yr2001', 'yr2002', 'yr2003', 'yr2004', 'yr2005', 'yr2006', 'yr2007',
    'yr2008', 'yr2009', 'yr2010', 'yr2011', 'yr2012', 'yr2013', 'yr2014', 'yr2015', 'yr2016', 'yr2017',
    'yr2018', 'yr2019', 'yr2020', 'yr2021', 'yr2022', 'yr2023', 'yr2024', 'yr2025'
))
