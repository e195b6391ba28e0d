SELECT row_number() OVER (
           ORDER BY status_time DESC, component, status, message, details)::INT AS place, *
FROM loader_status
QUALIFY place <= 50
