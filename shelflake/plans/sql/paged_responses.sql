-- Usable responses with the offset that was requested.
-- uses: usable_responses
SELECT *, try_cast(regexp_extract(try_cast(request_params AS JSON) ->> 'offset', '^-?[0-9]+$') AS INT)
              AS requested_offset
FROM usable_responses
