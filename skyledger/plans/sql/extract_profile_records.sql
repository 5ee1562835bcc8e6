-- One record per profile page read with regular expressions; rejected when a field is absent.
WITH p AS (SELECT page_id, url, html FROM web_pages WHERE kind = 'profile'),
f AS (SELECT page_id, url,
             regexp_extract_all(html, '(?s)<h1 class="co-name"[^>]*>(.*?)</h1>', 1)[1] AS name,
             regexp_extract_all(html, '(?s)<section class="co-desc"[^>]*>(.*?)</section>', 1)[1] AS descr,
             list_filter(list_transform(regexp_extract_all(html, '(?s)<span class="co-field"[^>]*>(.*?)</span>', 1),
                                        lambda x: trim(regexp_replace(x, '<[^>]*>', '', 'g'))),
                         lambda x: starts_with(x, 'Industry: '))[1] AS industry,
             regexp_extract_all(html, '(?s)<p class="co-addr"[^>]*>(.*?)</p>', 1)[1] AS addr,
             regexp_extract_all(html, '(?s)<a class="co-phone"[^>]*>(.*?)</a>', 1)[1] AS phone,
             regexp_extract_all(html, '(?s)<a class="co-web"[^>]*>(.*?)</a>', 1)[1] AS web
      FROM p),
g AS (SELECT page_id,
             nullif(regexp_extract(url, '/quote/([^/?#]+)', 1), '') AS ticker,
             trim(regexp_replace(name, '<[^>]*>', '', 'g')) AS company_name,
             trim(regexp_replace(descr, '<[^>]*>', '', 'g')) AS profile,
             substr(industry, 11) AS industry,
             trim(regexp_replace(string_split(regexp_replace(addr, '<br ?/?>', chr(10), 'g'), chr(10))[1], '<[^>]*>', '', 'g')) AS addressl1,
             trim(regexp_replace(string_split(regexp_replace(addr, '<br ?/?>', chr(10), 'g'), chr(10))[2], '<[^>]*>', '', 'g')) AS addressl2,
             trim(regexp_replace(phone, '<[^>]*>', '', 'g')) AS phone,
             trim(regexp_replace(web, '<[^>]*>', '', 'g')) AS website
      FROM f)
SELECT *, (company_name IS NULL OR profile IS NULL OR industry IS NULL OR addressl1 IS NULL
           OR addressl2 IS NULL OR phone IS NULL OR website IS NULL) AS rejected
FROM g
