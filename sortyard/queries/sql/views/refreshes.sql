SELECT DISTINCT received_at FROM notifications
WHERE channel = 'load_cache' AND received_at IS NOT NULL
