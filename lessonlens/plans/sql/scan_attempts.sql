SELECT * FROM whole_logs
