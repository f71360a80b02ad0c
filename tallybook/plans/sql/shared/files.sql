SELECT path, content, make_timestamp(epoch_us(modified_at)) AS modified_at,
       split_part(path, '/', 1) AS area, split_part(path, '/', 2) AS folder,
       array_to_string(string_split(path, '/')[3:], '/') AS name,
       coalesce(octet_length(content), 0) AS bytes, sha256(content) AS sha256,
       try(decode(content)::JSON) AS doc
FROM stored_files
