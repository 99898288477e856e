-- Occurrences of each word; words are runs of characters other than space, tab, LF, CR and FF.
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
