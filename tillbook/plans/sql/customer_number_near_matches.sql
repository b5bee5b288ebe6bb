-- uses: merge_customer_registries
-- Brute force: every refused number is measured against the registered ones of similar length.
WITH refused AS (
    SELECT ltrim(numero_cliente, '0') AS document FROM tenders
    EXCEPT SELECT document FROM merge_customer_registries
), registered AS (
    SELECT document AS candidate FROM merge_customer_registries WHERE document <> ''
), pairs AS (
    SELECT
        document, candidate,
        len(list_filter(range(1, length(document) + 1), lambda n: document[:n] = candidate[:n]
            AND n <= length(candidate))) AS same
    FROM refused
    JOIN registered ON length(candidate) BETWEEN length(document) - 1 AND length(document) + 1
    WHERE document NOT IN ('', '999999999999')
        AND (document[:2] = candidate[:2] OR right(document, 2) = right(candidate, 2)
            OR length(document) < 6)
), slips AS (
    SELECT
        document, candidate,
        CASE
            WHEN length(document) > length(candidate)
                THEN if(document[same + 2:] = candidate[same + 1:], 'extra', NULL)
            WHEN length(document) < length(candidate)
                THEN if(document[same + 1:] = candidate[same + 2:], 'dropped', NULL)
            WHEN document[same + 2:] = candidate[same + 2:] THEN 'replaced'
            WHEN document[same + 1] = candidate[same + 2]
                AND document[same + 2] = candidate[same + 1]
                AND document[same + 3:] = candidate[same + 3:] THEN 'swapped'
        END AS slip
    FROM pairs
)
SELECT *, count(*) OVER (PARTITION BY document) AS candidates FROM slips WHERE slip IS NOT NULL
