-- read_topic: reference rows in DuckDB SQL over the tables of one folder.
SELECT partition, "offset", timestamp, decode(value) AS value FROM messages
