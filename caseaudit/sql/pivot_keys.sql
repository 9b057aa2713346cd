-- Employees that become columns of the workload matrix.
SELECT DISTINCT upper(rtrim(employee)) AS employee FROM workload_feed
WHERE employee IS NOT NULL AND feed IN ('assessment', 'open', 'resolved', 'pending', 'life_transactions', 'registered_components',
               'payment_requests', 'registrations', 'medical_opinions', 'decisions', 'waiting', 'tia')
