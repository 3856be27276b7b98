WITH basket AS (
    SELECT DISTINCT user_id, artist_id FROM member_plays
    WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count > 0
),
total AS (SELECT count(DISTINCT user_id) AS members FROM basket),
one AS (
    SELECT artist_id, count(*) AS n FROM basket GROUP BY artist_id
    HAVING count(*) * 100 >= (SELECT members FROM total)
),
held AS (SELECT user_id, artist_id FROM basket WHERE artist_id IN (SELECT artist_id FROM one)),
two AS (
    SELECT x.artist_id AS a, y.artist_id AS b, count(*) AS n
    FROM held x JOIN held y ON x.user_id = y.user_id AND x.artist_id != y.artist_id
    GROUP BY ALL HAVING count(*) * 100 >= (SELECT members FROM total)
),
three AS (
    SELECT p.a, p.b, z.artist_id AS c, count(*) AS n
    FROM two p
    JOIN held x ON x.artist_id = p.a
    JOIN held y ON y.artist_id = p.b AND y.user_id = x.user_id
    JOIN held z ON z.user_id = x.user_id AND z.artist_id NOT IN (p.a, p.b)
    WHERE p.a < p.b
    GROUP BY ALL HAVING count(*) * 100 >= (SELECT members FROM total)
),
rule AS (
    SELECT a AS artist_a, a AS artist_b, b AS suggested_id, two.n AS members, one.n AS given
    FROM two JOIN one ON one.artist_id = a
    UNION ALL
    SELECT a, b, c, three.n, two.n FROM three JOIN two USING (a, b)
)
SELECT artist_a, artist_b, suggested_id, members, members / given AS confidence,
       (members / given) / (one.n / (SELECT members FROM total)) AS lift
FROM rule JOIN one ON one.artist_id = suggested_id
WHERE members * 100 >= given * 30
