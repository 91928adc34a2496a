WITH sizes AS (
    SELECT *, len([x FOR x IN string_split(text, '.') IF x <> '']) AS num_sentences,
        len(string_split(text, ' ')) AS num_words, length(text) AS num_characters
    FROM (
        SELECT *, trim(coalesce(msg_text, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS trimmed,
            regexp_replace(regexp_replace(regexp_replace(trimmed, '[\n\t/]', '', 'g'), '<[^<]+?>', '', 'g'),
                '[0-9]', '', 'g') AS text
        FROM messages WHERE msg_kind IN ('issue', 'pull_request')
    )
)
SELECT msg_id, row_number() OVER (thread ORDER BY msg_timestamp, msg_id) AS position,
    num_sentences, num_words, num_characters,
    coalesce(num_sentences / nullif(sum(num_sentences) OVER thread, 0), 0) AS sentence_share,
    num_words / sum(num_words) OVER thread AS word_share,
    coalesce(num_characters / nullif(sum(num_characters) OVER thread, 0), 0) AS character_share
FROM sizes WINDOW thread AS (PARTITION BY repo_id, issue_id, pull_request_id)
