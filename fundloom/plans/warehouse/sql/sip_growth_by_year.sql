-- Each year's SIP amount against that of the year before.
SELECT own.year, own.total_sip, own.total_sip / nullif(base.total_sip, 0) - 1 AS yoy_growth
FROM sip_totals_by_year own LEFT JOIN sip_totals_by_year base ON base.year = own.year - 1
ORDER BY own.year
