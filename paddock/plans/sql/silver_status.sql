-- Silver form of the status source: missing token as NULL, text read as numbers or dates by column.
SELECT statusId, NULLIF(status, '\N') AS status FROM statuses
