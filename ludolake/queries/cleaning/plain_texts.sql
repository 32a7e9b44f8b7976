WITH layout AS (
    SELECT '<br>|</br>|<br />|</?li>|</?p>|</?strong>|<ul class="bb_ul">|</ul>|<h2 class="bb_tag">|</h2>' AS tags
), markup AS (
    SELECT tags || '|<a href=|<img src=|</?h1>|</?i>|</?a>' AS prose, tags || '|\r|\t|\n' AS requirements FROM layout
)
SELECT seq,
       CASE WHEN detailed_description NOT IN ('', 'NA', 'NaN')
            THEN regexp_replace(detailed_description, prose, '', 'gi') END AS detailed_description,
       CASE WHEN supported_languages NOT IN ('', 'NA', 'NaN')
            THEN replace(regexp_replace(supported_languages, prose, '', 'gi'), '*', ' ') END AS languages,
       CASE WHEN pc_requirements.minimum NOT IN ('', 'NA', 'NaN')
            THEN regexp_replace(pc_requirements.minimum, requirements, '', 'gi') END AS pc_requirements_minimum
FROM store_details, markup
