-- uses: parsed_export
SELECT TRY_CAST(f['_id'] AS BIGINT) AS event_id,
       TRY_CAST(f['_rev'] AS INTEGER) AS revision,
       f['BusinessUnit'] AS business_unit,
       f['eventOccurredDate'] AS event_occurred_date,
       f['eventOccurredDatelday'] AS event_occurred_lday,
       f['companyInvolved'] AS company_involved,
       f['operationOrDevelopment'] AS operation_or_development,
       f['jobTypeObserved'] AS job_type_observed,
       f['event'] AS event_kind,
       f['eventClassification'] AS event_classification,
       f['eventType'] AS event_type,
       f['stopJob'] AS stop_job,
       f['immediateActionsTaken'] AS immediate_actions_taken,
       f['actionCompletedOnsiteDetail'] AS onsite_detail,
       f['furtherActionNecessaryComments'] AS further_action_comments,
       f['rigInvolved'] AS rig_involved,
       f['incidentDescription'] AS incident_description,
       TRY_CAST(f['assetId'] AS BIGINT) AS asset_id,
       TRY_CAST(f['distanceFt'] AS DOUBLE) AS distance_ft,
       f['createdBy'] AS created_by,
       try_strptime(f['deletedDate'], [
           '%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M', '%m/%d/%Y'
       ]) AS deleted_date,
       try_strptime(f['receivedAt'], [
           '%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M', '%m/%d/%Y'
       ]) AS received_at
FROM (
    SELECT map(names, list_resize(fields, len(names))) AS f
    FROM parsed_export
    WHERE outcome = 'loaded'
)
WHERE event_id IS NOT NULL AND revision IS NOT NULL AND received_at IS NOT NULL
  AND (asset_id IS NULL) = (f['assetId'] IS NULL)
  AND (distance_ft IS NULL) = (f['distanceFt'] IS NULL)
  AND (deleted_date IS NULL) = (f['deletedDate'] IS NULL)
