-- Observations owned by the tidepool program, without data bytes.
WITH p AS (SELECT any_value(program_id) AS pid FROM program_definitions
           WHERE regexp_matches(idl_json, '"name":\s*"tidepool"') AND program_id IS NOT NULL)
SELECT pubkey, slot, owner, lamports, executable, CAST(octet_length(data) AS INTEGER) AS data_len, source_kind, signature
FROM raw_accounts, p WHERE owner = p.pid
