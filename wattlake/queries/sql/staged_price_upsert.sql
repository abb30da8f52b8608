WITH incoming AS (${clean_staged_rows})
${upserted_prices}
