WITH RECURSIVE spellings AS (
    SELECT
        publisher,
        count(*) AS row_count,
        regexp_replace(
            translate(publisher, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^a-z0-9[:^ascii:]]', '', 'g'
        ) AS form
    FROM title_sales
    WHERE publisher IS NOT NULL
    GROUP BY publisher
),
forms AS (SELECT DISTINCT form FROM spellings),
cuts AS (
    SELECT form, i, left(form, i - 1) || substr(form, i + 1) AS rest
    FROM (SELECT form, unnest(range(1, length(form) + 1)) AS i FROM forms WHERE length(form) >= 8)
),
insertions AS (SELECT form, rest FROM cuts WHERE length(rest) >= 8 AND rest IN (FROM forms)),
links (form, other) AS (
    SELECT a.form, b.form FROM cuts AS a JOIN cuts AS b USING (i, rest)
    UNION SELECT form, rest FROM insertions
    UNION SELECT rest, form FROM insertions
),
reachable (form, other) AS (
    SELECT form, form FROM forms
    UNION
    SELECT reachable.form, links.other FROM reachable JOIN links ON links.form = reachable.other
),
roots AS (SELECT form, min(other) AS root FROM reachable GROUP BY form)
SELECT
    publisher,
    row_count,
    first_value(publisher) OVER (PARTITION BY root ORDER BY row_count DESC, publisher)
        AS canonical_publisher,
    count(*) OVER (PARTITION BY root) AS group_size
FROM spellings JOIN roots USING (form)
