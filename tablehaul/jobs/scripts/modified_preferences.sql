-- The preferences that were modified after from_date, up to and including to_date.
SELECT user_id, preference_type_id, modified_on, '$[?from_date]' AS from_date, '$[?to_date]' AS to_date
FROM user_preferences
WHERE modified_on > TIMESTAMP_NTZ '$[?from_date]' AND modified_on <= TIMESTAMP_NTZ '$[?to_date]';
