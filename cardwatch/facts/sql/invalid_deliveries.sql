SELECT * FROM checked_deliveries WHERE reason IS NOT NULL
