-- Contacts linked by e-mail addresses and phone numbers, followed link by link.
WITH RECURSIVE identifiers AS (
  SELECT ContactId, 'm' || lower(trim(ContactEmailAddress)) AS identifier FROM contacts WHERE trim(ContactEmailAddress) != ''
  UNION SELECT ContactId, 'm' || lower(trim(AlternateEmailAddress)) FROM contacts WHERE trim(AlternateEmailAddress) != ''
  UNION SELECT ContactId, 'p' || regexp_replace(ContactPhoneNumber, '[^0-9]', '', 'g') FROM contacts
  WHERE regexp_matches(ContactPhoneNumber, '[0-9]')
), links AS (
  SELECT DISTINCT a.ContactId AS a, b.ContactId AS b FROM identifiers a JOIN identifiers b USING (identifier)
), reached AS (
  SELECT a, b FROM links
  UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
)
SELECT a AS ContactId, min(b) AS GroupId, count(*) AS group_size FROM reached GROUP BY a HAVING count(*) > 1
