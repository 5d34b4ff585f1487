CASE WHEN json_type(body, '$1') IN ('$2', '$3', '$4') THEN TRY_CAST(body ->> '$1' AS $2) END
