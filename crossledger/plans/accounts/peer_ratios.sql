-- Each peer group's ratios to GDP and what they rest on.
-- uses: reported_flows
SELECT flow, year, fill_group, count(*) AS members, count(*) FILTER (donor) AS donors,
       sum(paid) FILTER (donor) / nullif(sum(gdp) FILTER (donor), 0) AS paid_ratio,
       sum(rec) FILTER (donor) / nullif(sum(gdp) FILTER (donor), 0) AS rec_ratio,
       coalesce(sum(gdp) FILTER (donor), 0) / nullif(sum(gdp), 0) AS gdp_coverage,
       max(gdp) FILTER (donor) / nullif(sum(gdp) FILTER (donor), 0) AS top_donor_share
FROM reported_flows GROUP BY ALL
