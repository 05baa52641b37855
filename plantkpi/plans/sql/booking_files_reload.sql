SELECT unnest(['csv', 'json']) AS file_format, NULL::VARCHAR AS reject_reason, * FROM bookings
