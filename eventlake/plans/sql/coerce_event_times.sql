SELECT request_id, form, event_time, event_time::DATE AS date FROM {{posted_times}}
