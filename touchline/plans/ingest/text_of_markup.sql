-- The text of the column `markup`. It knows only the entities that the site uses.
nullif(trim(regexp_replace(
    regexp_replace(markup, '<[^>]*>', '', 'g')
        .regexp_replace('&#39;|&#x27;', '''', 'g')
        .replace('&quot;', '"')
        .replace('&nbsp;', ' ')
        .replace('&prime;', '′')
        .replace('&ndash;', '–')
        .replace('&amp;', '&'),
    '[\s\x{a0}]+', ' ', 'g'
)), '')
