-- uses: map_payment_codes
SELECT medio_pago AS code, min(authority_code) AS authority_code FROM map_payment_codes GROUP BY ALL
