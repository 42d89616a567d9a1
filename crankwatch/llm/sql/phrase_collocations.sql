WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), split AS (
    SELECT lang, row_number() OVER () AS piece_no, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), runs AS (
    SELECT lang, list(word) OVER ahead AS run
    FROM (SELECT lang, piece_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW ahead AS (PARTITION BY piece_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
), counts AS MATERIALIZED (
    SELECT lang, run[1:size] AS words, count(*) AS a
    FROM (SELECT *, unnest(range(1, len(run) + 1)) AS size FROM runs)
    GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT * FROM counts WHERE len(words) > 1 AND a >= 30
), absorbed AS (
    SELECT shorter.lang, shorter.words
    FROM (SELECT lang, a, words, unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS part
          FROM candidates) AS longer
    JOIN candidates AS shorter ON shorter.lang = longer.lang AND shorter.words = longer.part
    WHERE len(longer.words) > len(shorter.words) AND 100 * longer.a::HUGEINT >= 80 * shorter.a::HUGEINT
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, cuts.a, head.a AS l, rest.a AS r,
           (2000000 * cuts.a::HUGEINT // (head.a + rest.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM candidates ANTI JOIN absorbed USING (lang, words)) AS cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[1:cut]
    JOIN counts AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[cut + 1:4]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
