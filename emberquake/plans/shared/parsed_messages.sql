-- The messages with their value as JSON, where it is one well-formed object.
SELECT *, decode(msg_value) AS raw_value,
  CASE WHEN json_valid(raw_value)
       THEN if(json_type(raw_value) = 'OBJECT', raw_value::JSON, NULL) END AS doc
FROM topic_messages
