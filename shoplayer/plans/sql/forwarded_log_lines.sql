-- Non-null log lines forwarded verbatim.
SELECT file_name, received_at, line FROM app_log WHERE line IS NOT NULL
