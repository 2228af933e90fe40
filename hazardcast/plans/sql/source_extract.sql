-- uses: current_events
SELECT event_id, revision, e.business_unit, event_occurred_date, company_involved,
       operation_or_development, job_type_observed, event_kind, event_classification, event_type,
       stop_job, immediate_actions_taken, onsite_detail, further_action_comments, rig_involved,
       a.business_unit AS asset_unit
FROM current_events e
LEFT JOIN assets a USING (asset_id)
