CASE WHEN regexp_full_match(
    $text,
    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
) THEN TRY_CAST(
    regexp_replace($text, '(\.\d{3})\d+', '\1')
        || CASE WHEN regexp_matches($text, '(Z|[+-]\d\d:\d\d)$') THEN '' ELSE 'Z' END
    AS TIMESTAMPTZ
) END
