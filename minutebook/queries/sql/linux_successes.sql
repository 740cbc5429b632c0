-- uses: priced_jobs
SELECT * FROM priced_jobs WHERE os_category = 'Linux' AND conclusion = 'success'
