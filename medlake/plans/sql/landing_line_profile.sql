-- uses: _landing_headers
SELECT h.file_path,
       CAST(coalesce(c.row_count, 0) AS BIGINT) AS row_count,
       CAST(coalesce(c.malformed_rows, 0) AS BIGINT) AS malformed_rows,
       CAST(coalesce(m.blank_id_rows, 0) AS BIGINT) AS blank_id_rows,
       coalesce(m.null_counts, MAP {}) AS null_counts
FROM _landing_headers AS h
LEFT JOIN (
    SELECT l.file_path, count(*) AS row_count, count(*) FILTER (WHERE try(decode(l.line)) IS NULL) AS malformed_rows
    FROM landing_lines AS l WHERE l.line_no > 1 GROUP BY l.file_path
) AS c ON h.file_path = c.file_path
LEFT JOIN (
    SELECT file_path,
           map_from_entries(list({'k': name, 'v': cnt} ORDER BY first_pos)) AS null_counts,
           sum(cnt) FILTER (WHERE name = 'DESYNPUF_ID') AS blank_id_rows
    FROM (
        SELECT file_path, name, CAST(sum(cnt) AS BIGINT) AS cnt, min(pos) AS first_pos
        FROM (
            SELECT b.file_path, b.pos, h2.names[b.pos] AS name, count(*) AS cnt
            FROM (
                SELECT d.file_path, u.pos
                FROM (
                    SELECT p.file_path, p.txt, len(hh.names) AS n
                    FROM (
                        SELECT l.file_path, l.line_no, try(decode(l.line)) AS txt,
                               row_number() OVER (PARTITION BY l.file_path ORDER BY l.line_no) AS ord,
                               hd.size_bytes
                        FROM landing_lines AS l JOIN _landing_headers AS hd ON l.file_path = hd.file_path
                        WHERE l.line_no > 1 AND try(decode(l.line)) IS NOT NULL
                    ) AS p JOIN _landing_headers AS hh ON p.file_path = hh.file_path
                ) AS d,
                UNNEST(range(1, least(len(string_split(d.txt, ',')), d.n) + 1)) AS u(pos)
                WHERE regexp_full_match(string_split(d.txt, ',')[u.pos], '[ \t\n\r]*')
            ) AS b JOIN _landing_headers AS h2 ON b.file_path = h2.file_path
            GROUP BY b.file_path, b.pos, h2.names[b.pos]
        ) AS per_pos
        GROUP BY file_path, name
    ) AS per_name
    GROUP BY file_path
) AS m ON h.file_path = m.file_path
