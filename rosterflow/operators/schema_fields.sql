SELECT unnest([
    'gender', 'name.title', 'name.first', 'name.last', 'location.street.name', 'location.city', 'location.state',
    'location.country', 'location.coordinates.latitude', 'location.coordinates.longitude',
    'location.timezone.offset', 'location.timezone.description', 'email', 'login.uuid', 'login.username',
    'login.password', 'login.salt', 'login.md5', 'login.sha1', 'login.sha256', 'dob.date', 'registered.date',
    'phone', 'cell', 'id.name', 'id.value', 'picture.large', 'picture.medium', 'picture.thumbnail', 'nat'
]) AS field_path, 'string' AS declared
UNION ALL
SELECT unnest(['location.street.number', 'location.postcode', 'dob.age', 'registered.age']), 'integer'
UNION ALL
SELECT unnest([
    'name', 'location', 'location.street', 'location.coordinates', 'location.timezone',
    'login', 'dob', 'registered', 'id', 'picture'
]), 'object'
