-- uses: complete_report_counts
SELECT unit, day, 'observations' AS series, observations AS events FROM complete_report_counts
UNION ALL
SELECT unit, day, 'incidents', incidents FROM complete_report_counts
