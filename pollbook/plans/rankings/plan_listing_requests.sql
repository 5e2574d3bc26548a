-- The page to fetch for every spoken language with every programming language.
SELECT spoken.filter_code AS spoken_language, programming.filter_code AS list_language,
       'https://forge.example/trending'
           || if(list_language = 'any', '', '/' || list_language)
           || if(spoken_language = 'any', '', '?spoken_language_code=' || spoken_language) AS url,
       row_number() OVER (ORDER BY spoken.filter_order, spoken.filter_code,
                                   programming.filter_order, programming.filter_code)::INT AS slice_order
FROM list_filters AS spoken
JOIN list_filters AS programming ON spoken.filter_kind = 'spoken' AND programming.filter_kind = 'programming'
