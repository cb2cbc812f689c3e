-- Survey variables whose name contains S1501, with the label split into nine levels.
SELECT name, label,
       string_split(label, '!!')[1] AS level_1, string_split(label, '!!')[2] AS level_2,
       string_split(label, '!!')[3] AS level_3, string_split(label, '!!')[4] AS level_4,
       string_split(label, '!!')[5] AS level_5, string_split(label, '!!')[6] AS level_6,
       string_split(label, '!!')[7] AS level_7, string_split(label, '!!')[8] AS level_8,
       string_split(label, '!!')[9] AS level_9
FROM survey_variables WHERE contains(name, 'S1501')
