-- Two requests per stale repository.
SELECT repository_name, unnest(['detail', 'readme']) AS endpoint,
       'https://api.forge.example/repos/' || repository_name || unnest(['', '/readme']) AS url
FROM {{refresh_candidates}}
