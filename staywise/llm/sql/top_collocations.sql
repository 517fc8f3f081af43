-- Each language's 2000 strongest phrases of two to five words that occur at least 100 times, by their weakest cut.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS t(piece)
), counts AS (
    SELECT lang, array_to_string(words[i:i + size - 1], ' ') AS phrase, size, count(*) AS f
    FROM pieces, unnest(range(1, len(words) + 1)) AS starts(i), range(1, 6) AS sizes(size)
    WHERE i + size - 1 <= len(words)
    GROUP BY ALL HAVING count(*) >= 100
), totals AS (
    SELECT lang, sum(len(words)) AS n FROM pieces GROUP BY lang
), scored AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, rest.f AS r, n::BIGINT AS n,
           (1000 * n * c.f // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k FROM counts) c
    JOIN totals USING (lang)
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[1:k], ' ')
    JOIN counts rest ON rest.lang = c.lang AND rest.phrase = array_to_string(words[k + 1:], ' ')
    WHERE NOT EXISTS (
        FROM counts longer
        WHERE longer.lang = c.lang AND longer.size > c.size AND longer.f >= c.f
          AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank
FROM scored
QUALIFY rank <= 2000
