-- Running word counts once every line has arrived: equal to the batch word count.
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
