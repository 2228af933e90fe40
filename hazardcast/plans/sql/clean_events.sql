SELECT event_id, revision, business_unit, event_occurred_date,
       if(company_involved = 'Operator', 'Operator', 'Other') AS company_involved,
       operation_or_development, job_type_observed, event_kind, event_classification, event_type,
       coalesce(stop_job, 'No') AS stop_job,
       immediate_actions_taken,
       coalesce(rig_involved, 'No') AS rig_involved,
       coalesce(
           if(immediate_actions_taken = 'Further Action Necessary', NULL, onsite_detail),
           if(immediate_actions_taken = 'Action Completed Onsite', NULL, further_action_comments),
           'None'
       ) AS comments
FROM safety_events e
WHERE business_unit IS NOT NULL AND e.company_involved IS NOT NULL
  AND job_type_observed IS NOT NULL AND immediate_actions_taken IS NOT NULL
