-- uses: accepted_messages
SELECT
    msg_partition,
    msg_offset,
    sha256(email || 'demo-salt') AS email_hash,
    if(contains(email, '@'), email_domain, NULL) AS email_domain,
    gender,
    nat,
    age
FROM accepted_messages
