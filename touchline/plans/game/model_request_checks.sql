select request_id, route, status from ${checked_requests}
