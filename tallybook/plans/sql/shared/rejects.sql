-- uses: documents, violations
SELECT batch, line, raw,
       if(json_type(doc, '$.event_id') = 'VARCHAR'
              OR regexp_full_match(doc ->> 'event_id', '-?\d+'),
          doc ->> 'event_id', 'unknown') AS event_id
FROM documents SEMI JOIN violations USING (batch, line)
