-- The stacked workload feeds.
SELECT employee, aspect, volume, category FROM workload_feed
WHERE feed IN ('assessment', 'open', 'resolved', 'pending', 'life_transactions', 'registered_components',
               'payment_requests', 'registrations', 'medical_opinions', 'decisions', 'waiting', 'tia')
