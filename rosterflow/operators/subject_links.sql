-- uses: accepted_messages
WITH identifiers AS (
    SELECT subject_email, [login_uuid] AS identifier FROM accepted_messages WHERE trim(login_uuid, ' ') <> ''
    UNION
    SELECT subject_email, [id_name, id_value] FROM accepted_messages
    WHERE trim(id_name, ' ') <> '' AND trim(id_value, ' ') <> ''
)
SELECT DISTINCT x.subject_email AS a, y.subject_email AS b
FROM identifiers x JOIN identifiers y USING (identifier)
WHERE x.subject_email <> y.subject_email
