-- uses: dated_events, mapped_legacy_reports
SELECT * FROM mapped_legacy_reports
UNION ALL
SELECT 'current', event_id, business_unit, local_day, event_kind, event_classification,
       event_type, company_involved, stop_job, rig_involved, asset_id
FROM dated_events
