-- The retired system's reports under the current log's names and values.
SELECT 'legacy' AS origin, report_id AS source_id, trim(org_unit, ' ') AS unit,
       CAST(occurred_at AS DATE) AS day, event_kind, event_classification,
       CAST(NULL AS VARCHAR) AS event_type, employer AS company_involved,
       CASE WHEN work_stopped THEN 'Yes' WHEN NOT work_stopped THEN 'No' END AS stop_job,
       CASE [answer.field_value FOR answer IN form_answers IF answer.field_name = 'q001'][1]
           WHEN 'Y' THEN 'Yes'
           WHEN 'N' THEN 'No'
       END AS rig_involved,
       asset_id
FROM legacy_reports r
LEFT JOIN legacy_codes c ON c.type_code = upper(trim(r.type_code, ' '))
