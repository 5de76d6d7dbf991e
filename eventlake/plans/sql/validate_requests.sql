SELECT request_id, field, problem FROM {{request_problems}}
