SELECT * EXCLUDE (batch_date) FROM incoming
